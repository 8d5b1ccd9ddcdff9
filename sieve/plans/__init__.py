"""Ready-to-run jobs over a data folder, the batch publishing job, and the
reference SQL the tests compare them with."""
