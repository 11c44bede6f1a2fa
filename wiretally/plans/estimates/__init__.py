"""Approximations from bounded-size sketches, for queries too expensive to compute exactly."""
