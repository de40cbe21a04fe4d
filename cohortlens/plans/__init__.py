"""End-to-end jobs that compose the operators over the source tables."""
