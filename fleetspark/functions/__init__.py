"""Value tables and column-expression helpers shared by the operators."""
