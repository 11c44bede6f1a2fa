"""Detection of suspicious patterns in the flow history for security review."""
