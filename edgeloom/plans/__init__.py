"""End-to-end jobs that take storage paths, run operators and commit the results."""
