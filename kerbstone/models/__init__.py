"""Models trained on the registers, and renewal plan optimisation based on their estimates."""
