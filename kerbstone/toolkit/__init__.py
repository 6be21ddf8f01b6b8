"""Domain-independent Spark utilities shared by the other packages."""
