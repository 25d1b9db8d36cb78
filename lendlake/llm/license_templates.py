"""License template catalog: short license texts, standard notices, SPDX tags, names, and texts loaded from files."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

from pyspark.sql import SparkSession

from lendlake.sources import files

# Location of the full texts of common licenses on Debian and Ubuntu.
SYSTEM_LICENSES = "file:/usr/share/common-licenses"


class LicenseTemplate(NamedTuple):
    """Reference text that identifies a ``license``. ``kind`` is ``text``, ``notice``, ``tag`` or ``mention``."""

    license: str
    kind: str
    text: str


# Verbatim texts of short licenses, keyed by SPDX identifier. The two BSD licenses share all but one clause.
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, "
    "INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
    "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING "
    "IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
SHORT_LICENSE_TEXTS = {
    "BSD-2-Clause": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission. "
        f"{_BSD_DISCLAIMER}"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
        "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, "
        "DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
        "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS '
        "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
        "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
        "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
        "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
}

# Standard header notices for these licenses.
LICENSE_NOTICES = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
# The notice shared by all GNU software licenses, and the names and versions of the GNU licenses.
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free "
    "Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_GNU_LICENSES = (
    ("AGPL", "GNU Affero General Public License", ("3",)),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
)

# Creative Commons license elements, their six combinations and their versions.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivs",
    "SA": "ShareAlike",
}
_CC_COMBINATIONS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Names used to mention the remaining licenses in prose.
LICENSE_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "Artistic-1.0-Perl": ("Perl Artistic License",),
    "Artistic-2.0": ("Artistic License 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "BSL-1.0": ("Boost Software License",),
    "CC0-1.0": ("CC0 1.0",),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v. 2.0"),
    "ISC": ("the ISC License",),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    "MIT": ("the MIT License",),
    "MPL-1.1": ("Mozilla Public License Version 1.1",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
}

# Overrides for files in ``SYSTEM_LICENSES`` that are not named after their SPDX identifier.
_SPDX_ID_BY_FILENAME = {"Artistic": "Artistic-1.0-Perl", "BSD": "BSD-3-Clause"}


def build_license_catalog(
    extra_templates: list[LicenseTemplate] | None = None,
) -> list[LicenseTemplate]:
    """Return the built-in templates and any ``extra_templates``, plus an SPDX tag template for every license."""
    templates = [
        LicenseTemplate(spdx_id, "text", text)
        for spdx_id, text in SHORT_LICENSE_TEXTS.items()
    ]
    templates += [
        LicenseTemplate(spdx_id, "notice", text)
        for spdx_id, text in LICENSE_NOTICES.items()
    ]
    templates += [
        LicenseTemplate(spdx_id, "mention", text)
        for spdx_id, mentions in LICENSE_NAMES.items()
        for text in mentions
    ]
    templates += [
        *_generate_gnu_templates(),
        *_generate_creative_commons_templates(),
        *(extra_templates or []),
    ]
    spdx_ids = sorted({template.license for template in templates})
    spdx_ids += [
        spdx_id + suffix
        for spdx_id in spdx_ids
        if re.match("[AL]?GPL|GFDL", spdx_id)
        for suffix in ("-only", "-or-later")
    ]
    return templates + [
        LicenseTemplate(spdx_id, "tag", f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in spdx_ids
    ]


def read_license_texts(spark: SparkSession, texts_dir: str) -> list[LicenseTemplate]:
    """Read full license texts from a directory of files named by SPDX identifier, with or without ``.txt``.

    ``.0`` is appended to versions without a dot. Files with identical content, such as ``GPL`` and ``GPL-3``, are
    deduplicated by keeping the longest name. Raises ``FileNotFoundError`` if there are no files.
    """
    spdx_id_by_text = {}
    for filename in sorted(files.list_names(spark, texts_dir), key=len):
        name = re.sub(r"(-\d)$", r"\1.0", filename.removesuffix(".txt"))
        spdx_id_by_text[
            files.read(spark, f"{texts_dir}/{filename}").decode(errors="replace")
        ] = _SPDX_ID_BY_FILENAME.get(name, name)
    if not spdx_id_by_text:
        raise FileNotFoundError(f"there are no license texts in {texts_dir}")
    return sorted(
        LicenseTemplate(spdx_id, "text", text)
        for text, spdx_id in spdx_id_by_text.items()
    )


def _generate_gnu_templates() -> Iterator[LicenseTemplate]:
    for family, name, versions in _GNU_LICENSES:
        for version in versions:
            spdx_id = f"{family}-{float(version)}"
            yield LicenseTemplate(spdx_id, "mention", f"{name}, version {version}")
            yield LicenseTemplate(spdx_id, "mention", f"{name} v{version}")
            if family != "GFDL":
                yield LicenseTemplate(
                    spdx_id, "notice", _GNU_NOTICE.format(name=name, version=version)
                )


def _generate_creative_commons_templates() -> Iterator[LicenseTemplate]:
    for code, version in product(_CC_COMBINATIONS, _CC_VERSIONS):
        name = "-".join(_CC_ELEMENTS[element] for element in code.split("-"))
        name = name.replace("NoDerivs", "NoDerivatives") if version == "4.0" else name
        spdx_id = f"CC-{code}-{version}"
        full_name = f"Creative Commons {name} {version}"
        yield LicenseTemplate(
            spdx_id, "tag", f"creativecommons.org/licenses/{code}/{version}"
        )
        yield LicenseTemplate(spdx_id, "notice", f"is licensed under a {full_name}")
        yield LicenseTemplate(spdx_id, "mention", full_name)
        yield LicenseTemplate(spdx_id, "mention", f"CC {code} {version}")
