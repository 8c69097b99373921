SELECT {
    user_id: '', member_year: 0e0, user_level: 0e0,
    excellent: 0e0, very_good: 0e0, average: 0e0, poor: 0e0, terrible: 0e0
} AS nothing_shown
