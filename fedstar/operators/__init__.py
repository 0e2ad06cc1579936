"""Generic DataFrame operators, independent of the federation's data model."""
