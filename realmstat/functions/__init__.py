"""Column expressions and the ordered-fold helper shared by the operators."""
