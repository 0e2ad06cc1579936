-- uses: dim_organisation
SELECT ma_key, ma_uin, affiliate_name FROM dim_organisation
