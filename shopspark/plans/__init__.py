"""Multi-stage jobs built from the operators: checkout and log replays."""
