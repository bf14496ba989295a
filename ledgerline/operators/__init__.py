"""Reusable DataFrame operators: calendars, fills, as-of joins, top-k, streaks and tree walks."""
