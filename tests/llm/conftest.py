from hypothesis import settings

# Disable deadlines: these tests check correctness, and the first example can be slow because Arrow imports pandas lazily.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")
