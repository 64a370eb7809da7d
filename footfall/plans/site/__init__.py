"""Website navigation analytics and visitor identity resolution."""
