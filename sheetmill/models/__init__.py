"""Models trained on payroll data to classify inputs that the fixed rules do not cover."""
