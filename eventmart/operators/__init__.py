"""Generic DataFrame operators, parameterized by keys, sort orders and rules."""
