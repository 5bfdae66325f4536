"""Approximate jobs that accept a documented error in exchange for lower compute cost."""
