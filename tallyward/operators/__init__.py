"""Generic DataFrame operators, independent of domain concepts such as clients and holdings."""
