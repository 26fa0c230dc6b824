"""Test data builders and simple, unoptimized reference implementations that compute expected job results."""
