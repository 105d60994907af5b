"""Generic DataFrame transformations that are independent of the clinical schemas."""
