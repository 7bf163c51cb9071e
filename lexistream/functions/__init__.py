"""Column functions: text normalisation, script tests, labels and time."""
