"""Clinic domain: doctors, patients, appointments, treatments and billing."""
