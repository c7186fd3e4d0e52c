"""Racing jobs: each composes sources and operators into one lazy plan."""
