"""Generic DataFrame operators with no telecom-specific logic. All of them tolerate heavily skewed keys."""
