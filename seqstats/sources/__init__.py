"""Text-folder sources, sorted text sinks and output-path guards."""
