"""Change tracking for the work program register, based on periodic full snapshots."""
