"""The store and web reports, their variants, and runs requested through a settings table."""
