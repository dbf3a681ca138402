SELECT
    id,
    coalesce($present(skills), 'Not available') AS skills,
    coalesce($present(certifications), 'Not available') AS certifications
FROM employees
