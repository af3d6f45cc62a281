"""Generic DataFrame operators, parameterized by column names, predicates and rules, with no election-specific logic."""
