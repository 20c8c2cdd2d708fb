"""Models and rules learned from page, check and history data."""
