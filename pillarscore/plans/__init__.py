"""Jobs and named reports built from the operators."""
