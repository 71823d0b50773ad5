"""Pre- and post-copy audits. They report counts and positions, never sensitive values."""
