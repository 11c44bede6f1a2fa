"""Column expressions. Invalid input returns null instead of raising, regardless of ANSI mode."""
