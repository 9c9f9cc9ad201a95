"""Measure and improve play-to-song matching. The activity log identifies songs only by text."""
