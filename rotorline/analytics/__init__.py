"""Statistics, detectors and models over stored readings."""
