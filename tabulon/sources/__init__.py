"""Readers and writers: declared table schemas, delimited and LIBSVM text, sinks."""
