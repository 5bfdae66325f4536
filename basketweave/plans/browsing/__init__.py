"""Jobs that analyse browsing sessions and the events that follow a page view or purchase."""
