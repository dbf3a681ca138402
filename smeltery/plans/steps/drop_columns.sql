SELECT * EXCLUDE (
    name, email, phone, address, emergency_contact, emergency_phone, attendance_rate,
    training_hours, sick_days
)
FROM employees
