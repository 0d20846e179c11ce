"""DataFrame-to-DataFrame operators, independent of file I/O."""
