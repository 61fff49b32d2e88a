"""Jobs that turn a raw web corpus into training data for language models."""
