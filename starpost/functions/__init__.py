"""Column functions: JSON typing over Variant, Python-literal decoding, text output."""
