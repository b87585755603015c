"""DataFrame-to-DataFrame operators over events and history."""
