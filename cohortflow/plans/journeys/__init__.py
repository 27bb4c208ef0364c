"""User journeys, sessions and subscription plans."""
