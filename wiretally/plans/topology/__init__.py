"""Network topology analyses on the host graph."""
