"""Query plans as DataFrame functions, grouped by domain."""
