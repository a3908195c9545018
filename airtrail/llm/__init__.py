"""Text-corpus operators: fingerprints, duplicate removal, classifiers, packing and token files."""
