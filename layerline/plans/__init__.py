"""Jobs built from the operators: delivery checks, loads, splits and reports."""
