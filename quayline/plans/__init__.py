"""Entity definitions, the rental models and the persisted batch track."""
