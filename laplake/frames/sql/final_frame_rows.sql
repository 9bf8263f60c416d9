-- The clean frames that no rewind undid.
-- needs: clean_frame_rows
SELECT * FROM clean_frame_rows
QUALIFY coalesce(frame_id < min(frame_id) OVER (
    PARTITION BY session_uid ORDER BY overall_frame_id
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
), true)
