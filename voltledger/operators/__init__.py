"""DataFrame-to-DataFrame operators. They persist nothing except checkpoints."""
