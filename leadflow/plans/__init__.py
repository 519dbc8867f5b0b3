"""End-to-end jobs: top-up, drain and verification, each as a plan and an apply half."""
