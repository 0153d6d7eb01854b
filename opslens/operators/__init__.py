"""DataFrame operators: reports, rollups, series, alerts, change logs, backups."""
