"""The ten standard reports on the flow history."""
