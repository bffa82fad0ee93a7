"""Upload history: the archive, current snapshots, and the impact of late or corrected rows."""
