"""Command-line interface. See `python -m wardhouse --help`."""
