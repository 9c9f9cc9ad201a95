"""Models trained on listening activity. All per-user, per-song and per-artist state stays distributed."""
