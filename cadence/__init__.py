"""Analytics jobs for exercise-bike workout histories, service telemetry and account records."""
