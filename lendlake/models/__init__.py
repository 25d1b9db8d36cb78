"""Models trained on the lending history, each with its own holdout evaluation."""
