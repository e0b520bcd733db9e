"""Business reports: the marts, routes, traffic and the star schema."""
