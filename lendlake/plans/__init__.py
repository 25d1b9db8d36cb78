"""Job entry points.

Every public function in these modules takes a SparkSession and a data directory and returns a DataFrame.
Jobs that write output also take ``out_dir``, the path of an ``OutputFolder``. If it is omitted, they write to a
new directory in the shared workspace. Jobs never modify their input directory.
"""
