"""Models trained on the flow history."""
