"""Table operators: ``DataFrame -> DataFrame`` functions that chain with ``.transform``."""
