"""Exact top-k recommendations per user or movie, without scoring every user-movie pair."""
