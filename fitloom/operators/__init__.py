"""DataFrame operators for cleaning, encoding, scaling, selection, profiling and evaluation, plus shared utilities."""
