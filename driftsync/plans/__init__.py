"""End-to-end plans: the drift gate and table synchronisation."""
