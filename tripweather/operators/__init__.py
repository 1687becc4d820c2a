"""DataFrame-to-DataFrame operators: trips, weather, requests, store, analytics."""
