"""Analysis logic, expressed as DataFrame transformations."""
