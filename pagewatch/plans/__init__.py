"""Jobs: the operators composed over a data folder, one function per job."""
